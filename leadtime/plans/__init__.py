"""Named jobs: each reads the input tables of a source folder and returns one result."""
