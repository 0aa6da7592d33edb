"""Jobs that plan downloads and parse raw documents into tables."""
