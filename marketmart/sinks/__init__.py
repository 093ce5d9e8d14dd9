"""Writers: versioned raw and star-schema tables and the run logs."""
