"""Where the data comes from and goes to: the tables, the ERP service and its response pages, tables that arriving files are landed in, and the report
writer."""
