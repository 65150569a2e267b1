"""DataFrame plans: star schema, marts, report views, checks and analyses."""
