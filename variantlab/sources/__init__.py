"""Input schemas, table loaders, file readers and writers, stored API responses."""
