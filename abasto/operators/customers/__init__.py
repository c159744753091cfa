"""Customer identity resolution, profiles, purchase history and recommendations."""
