"""Property sales cleaning, change previews and exports."""
