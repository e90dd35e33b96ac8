"""Jobs that link students to registry records by name and save the links."""
