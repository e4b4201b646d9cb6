"""Sources: landed records and files read into typed DataFrames."""
