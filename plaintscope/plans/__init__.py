"""End-to-end jobs that read from paths, write outputs and return them reloaded from storage."""
