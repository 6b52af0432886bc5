"""Jobs over a store folder: one function per published query."""
