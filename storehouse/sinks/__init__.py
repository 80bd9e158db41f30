"""Writers: atomic versioned warehouse tables and JDBC export."""
