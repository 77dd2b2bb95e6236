"""Reading landed tables and writing layer outputs."""
