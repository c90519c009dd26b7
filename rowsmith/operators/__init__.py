"""DataFrame -> DataFrame operators. None of them knows a table's schema."""
