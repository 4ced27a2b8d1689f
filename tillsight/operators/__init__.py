"""DataFrame -> DataFrame analyses over till lines and product rows."""
