"""Jobs: each reads the input tables from a folder and runs one report or load."""
