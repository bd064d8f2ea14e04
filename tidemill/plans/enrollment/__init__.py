"""The enrollment warehouse: twelve table definitions and the loads and merges that enforce their constraints."""
