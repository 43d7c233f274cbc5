"""Storage layer: feeds, landing folders, tables, cursors and run logs."""
