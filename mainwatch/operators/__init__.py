"""DataFrame transformations. They can be chained with ``DataFrame.transform`` and do not publish any output."""
