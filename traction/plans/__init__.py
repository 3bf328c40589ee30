"""Ready-to-run jobs over a folder of tables, with reference SQL beside them."""
