"""Storage I/O for input tables, uploaded sheets, intermediate results and run outputs."""
