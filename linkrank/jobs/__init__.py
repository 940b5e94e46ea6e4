"""Jobs that read and write folders, built from the operators."""
