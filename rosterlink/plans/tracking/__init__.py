"""Reports on applications, documents and visa compliance."""
