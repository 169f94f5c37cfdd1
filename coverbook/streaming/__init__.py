"""Tables kept up to date by Structured Streaming as raw data arrives."""
