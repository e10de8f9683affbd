"""DataFrame-to-DataFrame analyses over typed legs and passengers."""
