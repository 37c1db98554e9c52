"""Reading and writing files and catalog tables, and parsing delimited text lines."""
