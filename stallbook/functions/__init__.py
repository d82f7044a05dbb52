"""Column expressions shared by the jobs and reports. All of them run inside the JVM."""
