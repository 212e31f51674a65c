-- After a replace the target holds exactly the loaded rows.
SELECT * FROM stored_citations
