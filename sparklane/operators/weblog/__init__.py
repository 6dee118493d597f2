"""Page-view analytics over web server access logs."""
