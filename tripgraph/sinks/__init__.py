"""Writers: serving layouts and the interchange formats (CSV, JSON lines, JSON arrays)."""
