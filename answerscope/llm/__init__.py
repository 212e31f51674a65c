"""Operators that prepare training text: filtering, de-duplication, mixing and sharding."""
