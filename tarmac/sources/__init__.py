"""Line tables, flight and carrier parsing, text files and text sinks."""
