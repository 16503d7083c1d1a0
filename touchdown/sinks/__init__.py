"""Writers for the arrivals table, the report archive, quarantines and JDBC databases."""
