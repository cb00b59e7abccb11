"""Column expressions used by the jobs. Everything here stays inside the JVM
(whole-stage codegen) unless a module says otherwise."""
