"""Where data comes from and goes to: declared schemas of the CRM tables,
landing from a relational database, versioned landed tables, and the workbook
codec with the jobs that read approval workbooks and write import workbooks."""
