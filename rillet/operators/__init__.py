"""DataFrame -> DataFrame operators. Nothing here collects data rows."""
