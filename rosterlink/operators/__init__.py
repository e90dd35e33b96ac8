"""Generic DataFrame operators, independent of the admissions domain and file I/O."""
