"""Writers of report files."""
