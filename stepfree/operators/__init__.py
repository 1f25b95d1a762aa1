"""DataFrame transformations for findings and pages. They take no paths and publish no output."""
