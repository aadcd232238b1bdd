"""Reports over posts, comments and the message log, as DataFrame transformations."""
