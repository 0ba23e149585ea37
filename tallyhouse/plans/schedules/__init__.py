"""Parse stored schedule and attendance pages for four sports and analyze home advantage."""
