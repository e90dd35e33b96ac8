"""Jobs that find duplicate students and candidate pairs missed by exact token matching."""
