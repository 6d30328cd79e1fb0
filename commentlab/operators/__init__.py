"""DataFrame transformations and model fitting, independent of the data source."""
