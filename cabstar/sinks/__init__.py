"""Writers for catalog tables and views."""
