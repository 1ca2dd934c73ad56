"""The play-event stream: windowed counts, landing, monitoring."""
