"""DataFrame -> DataFrame operators of the lake, grouped by zone and concern."""
