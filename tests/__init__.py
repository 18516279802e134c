import os

# On small matrices, NumPy multithreading only competes with Spark for CPU cores.
os.environ.setdefault("OMP_NUM_THREADS", "1")
