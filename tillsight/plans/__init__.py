"""Named jobs: each reads the tables of one data folder and returns its result DataFrame."""
