"""DataFrame plans for workout data: table builders, checks, views, reports and models."""
