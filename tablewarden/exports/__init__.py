"""Tools for published exports: weekly log exports, dataset inventory, and loading exports into tables."""
