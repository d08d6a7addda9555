"""DataFrame-to-DataFrame operators: reshape, update, spatial, catchment, models, quality."""
