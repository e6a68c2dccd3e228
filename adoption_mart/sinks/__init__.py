"""Writers: append-only staging tables and the replace-on-publish mart."""
