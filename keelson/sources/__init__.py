"""Table sources, message decoding and encoding, and loads."""
