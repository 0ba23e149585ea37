"""K-means analyses of home-run features, and centroid jobs on labelled vectors."""
