"""Readers and writers for table and landing directories, spreadsheets, exports and databases."""
