"""Reading raw inputs: file exports, files named by URL, and message feeds."""
