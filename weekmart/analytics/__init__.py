"""Reports and audits implemented as DataFrame transformations."""
