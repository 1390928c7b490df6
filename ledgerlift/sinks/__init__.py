"""Writers of targets and rejection logs."""
