"""Writers: search documents, bulk requests, index folders, tables, topics."""
