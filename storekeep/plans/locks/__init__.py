"""Jobs that analyze lock and session samples polled from the serving database."""
