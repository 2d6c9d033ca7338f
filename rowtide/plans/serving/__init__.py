"""The warehouse's serving layer: ad hoc SQL, CSV exports and nested documents."""
