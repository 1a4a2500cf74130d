"""Daily extracts from a relational database into dated CSV exports, and audits for missed data."""
