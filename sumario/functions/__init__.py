"""Column -> Column helpers shared by the reports."""
