"""Tables for application logs and user events."""
