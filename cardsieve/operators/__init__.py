"""DataFrame transformations: the screening rules and the skew-resistant operators they are built on."""
