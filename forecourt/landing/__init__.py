"""Pre-load validation of delivered files. Invalid files are reported as result rows and never raise an exception."""
