"""Table schemas, table loading, feed-line parsing and text-file scans."""
