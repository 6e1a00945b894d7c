"""Readers and writers: stored crawl tables, versioned state and exports."""
